"""DuckDB reference query for the final output of the streaming scoring job."""

from riskloom.plans.frames_sql import SERVING_VERSIONS
from riskloom.plans.serving_sql import score_responses_sql

STREAM_SCORE_REQUESTS = score_responses_sql(
    f"(SELECT DISTINCT * FROM score_requests LEFT JOIN {SERVING_VERSIONS} USING (stage))"
)
