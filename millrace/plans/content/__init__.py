"""Jobs for web content: a news site's posts and comments, scraped pages and a text feed."""

from millrace.plans.content.daily import news_catch_up, news_daily_run
from millrace.plans.content.feed import keyword_feed_filter
from millrace.plans.content.news import (
    comments_clean_load,
    post_children,
    posts_clean_load,
)
from millrace.plans.content.scrapes import quote_history_append, team_matches_extract
from millrace.plans.content.threads import comment_threads_load, comment_threads_stream

__all__ = [
    "comment_threads_load",
    "comment_threads_stream",
    "comments_clean_load",
    "keyword_feed_filter",
    "news_catch_up",
    "news_daily_run",
    "post_children",
    "posts_clean_load",
    "quote_history_append",
    "team_matches_extract",
]
