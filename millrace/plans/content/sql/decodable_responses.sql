SELECT response_id, endpoint, post_id, try_cast(body AS JSON) AS doc
FROM api_responses
WHERE json_type(doc) = 'OBJECT'
