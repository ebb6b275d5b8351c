SELECT *, if(json_type(try_cast(payload AS JSON)) = 'OBJECT', try_cast(payload AS JSON), NULL) AS doc
FROM business_messages
