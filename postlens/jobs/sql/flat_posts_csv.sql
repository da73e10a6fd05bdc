-- Each post as a flat row.
SELECT dataset_id, seq,
    CASE WHEN len(pair) = 2 AND isfinite(pair[1] + pair[2]) THEN printf('%.6f %.6f', pair[1], pair[2])
    END AS coordinates,
    created_at,
    CASE WHEN entities.hashtags IS NOT NULL
        THEN coalesce(array_to_string([x.text FOR x IN entities.hashtags], ' '), '') END AS hashtags,
    CASE WHEN entities.media IS NOT NULL
        THEN coalesce(array_to_string([x.expanded_url FOR x IN entities.media], ' '), '') END AS media,
    CASE WHEN entities.urls IS NOT NULL
        THEN coalesce(array_to_string([x.expanded_url FOR x IN entities.urls], ' '), '') END AS urls,
    favorite_count, id_str AS id, in_reply_to_screen_name, in_reply_to_status_id, in_reply_to_user_id,
    lang, place.full_name AS place, possibly_sensitive, retweet_count,
    retweeted_status.id_str AS retweet_id,
    retweeted_status."user".screen_name AS retweet_screen_name,
    source, text, 'https://twitter.com/' || author.screen_name || '/status/' || id_str AS tweet_url,
    author.created_at AS user_created_at, author.screen_name AS user_screen_name,
    author.default_profile_image AS user_default_profile_image, author.description AS user_description,
    author.favourites_count AS user_favourites_count, author.followers_count AS user_followers_count,
    author.friends_count AS user_friends_count, author.listed_count AS user_listed_count,
    author.location AS user_location, author.name AS user_name, author.screen_name AS user_screen_name_2,
    author.statuses_count AS user_statuses_count, author.time_zone AS user_time_zone,
    CASE WHEN author IS NOT NULL THEN coalesce(array_to_string(
        [x.expanded_url FOR x IN author.entities.url.urls IF x.expanded_url <> ''], ' '
    ), '') END AS user_urls,
    author.verified AS user_verified
FROM (SELECT *, p."user" AS author, p.coordinates.coordinates AS pair FROM posts p)
