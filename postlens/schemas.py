"""Explicit schemas for the input tables. The library never uses schema inference."""

# The post fields that the library reads. Other keys in the raw JSON are ignored.
POST_FIELDS = {
    "id": "BIGINT",
    "id_str": "STRING",
    "created_at": "STRING",
    "text": "STRING",
    "source": "STRING",
    "lang": "STRING",
    "favorite_count": "BIGINT",
    "retweet_count": "BIGINT",
    "possibly_sensitive": "BOOLEAN",
    "in_reply_to_screen_name": "STRING",
    "in_reply_to_status_id": "BIGINT",
    "in_reply_to_user_id": "BIGINT",
    "coordinates": "STRUCT<coordinates: ARRAY<DOUBLE>>",
    "place": "STRUCT<full_name: STRING>",
    "retweeted_status": "STRUCT<id_str: STRING, user: STRUCT<screen_name: STRING>>",
    "entities": """STRUCT<
        hashtags: ARRAY<STRUCT<text: STRING>>,
        user_mentions: ARRAY<STRUCT<screen_name: STRING>>,
        urls: ARRAY<STRUCT<expanded_url: STRING>>,
        media: ARRAY<STRUCT<type: STRING, media_url: STRING, expanded_url: STRING>>>""",
    "user": """STRUCT<
        screen_name: STRING, name: STRING, description: STRING, location: STRING,
        time_zone: STRING, created_at: STRING,
        followers_count: BIGINT, friends_count: BIGINT, favourites_count: BIGINT,
        listed_count: BIGINT, statuses_count: BIGINT,
        default_profile_image: BOOLEAN, verified: BOOLEAN,
        entities: STRUCT<url: STRUCT<urls: ARRAY<STRUCT<expanded_url: STRING>>>>>""",
}

POST_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in POST_FIELDS.items())

TABLE_SCHEMAS = {
    # One row per collected line. `seq` is the line order: unique within a dataset, with gaps.
    "posts": f"dataset_id BIGINT, seq BIGINT, {POST_SCHEMA}",
    # Raw JSON lines that have been collected but not yet ingested.
    "post_lines": "dataset_id BIGINT, line_no BIGINT, line STRING",
    # Archived posts that searches run against. `archive_id` is the arrival order.
    "archive_posts": f"archive_id BIGINT, {POST_SCHEMA}",
    # Recorded HTTP responses for photo URLs. A null status means the connection failed.
    "media_responses": "url STRING, status INT, content_type STRING, content BINARY",
    # The catalog: one row per search. `date_path` is empty until its job starts.
    "datasets": """dataset_id BIGINT, text STRING, date_path STRING, user STRING, status STRING,
        created TIMESTAMP, published TIMESTAMP, requested_count BIGINT""",
    # Three event logs. In each, the first column defines the order in which events are applied.
    "search_requests": """request_id BIGINT, submitted_at TIMESTAMP, user STRING, text STRING,
        count STRING""",
    "job_updates": """update_id BIGINT, received_at TIMESTAMP, job_id BIGINT, date_path STRING,
        status STRING""",
    "catalog_actions": """action_id BIGINT, acted_at TIMESTAMP, user STRING, dataset_id BIGINT,
        action STRING""",
    # One row per dataset selected for comparison with a base dataset.
    "comparisons": "base_id BIGINT, other_id BIGINT, requested_at TIMESTAMP",
}
