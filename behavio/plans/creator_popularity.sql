-- Per non-null creator of the typed log (one row per distinct valid line):
-- distinct videos, distinct viewers, rows, and whether all three reach their
-- mean over creators.
WITH typed AS (
    WITH valid AS (
        SELECT * FROM behavior_log
        WHERE coalesce(length(uid) > 0, false)
          AND coalesce(regexp_full_match(whether_to_keep, '[01-]'), false)
          AND coalesce(regexp_full_match(upload_time, '[0-9]+|-'), false)
          AND coalesce(regexp_full_match(video_duration, '[0-9]+|-'), false)
          AND coalesce(regexp_full_match("show", '[01-]'), false)
          AND coalesce(regexp_full_match(click, '[01-]'), false)
          AND coalesce(regexp_full_match(video_playback_time, '[0-9]+(\.[0-9]+)?|NaN|-'), false)
          AND coalesce(regexp_full_match(timestamp_of_behavior, '[0-9]{13}'), false)
          AND coalesce(regexp_full_match(comment, '[01-]'), false)
          AND coalesce(regexp_full_match("like", '[01-]'), false)
          AND coalesce(regexp_full_match(forward, '[01-]'), false)
    )
    SELECT DISTINCT
        CASE WHEN uid <> '-' THEN uid END AS uid,
        CASE WHEN gender <> '-' THEN gender END AS gender,
        CASE WHEN age <> '-' THEN age END AS age,
        CASE WHEN education <> '-' THEN education END AS education,
        CASE WHEN territory_code <> '-' THEN territory_code END AS territory_code,
        TRY_CAST(CASE WHEN whether_to_keep <> '-' THEN whether_to_keep END AS INTEGER) AS whether_to_keep,
        CASE WHEN installation_channel <> '-' THEN installation_channel END AS installation_channel,
        CASE WHEN vid <> '-' THEN vid END AS vid,
        CASE WHEN classification <> '-' THEN classification END AS classification,
        CASE WHEN tag <> '-' THEN tag END AS tag,
        CASE WHEN creator <> '-' THEN creator END AS creator,
        TRY_CAST(CASE WHEN upload_time <> '-' THEN upload_time END AS BIGINT) AS upload_time,
        TRY_CAST(CASE WHEN video_duration <> '-' THEN video_duration END AS INTEGER) AS video_duration,
        TRY_CAST(CASE WHEN "show" <> '-' THEN "show" END AS INTEGER) AS "show",
        TRY_CAST(CASE WHEN click <> '-' THEN click END AS INTEGER) AS click,
        CASE WHEN recommended_type <> '-' THEN recommended_type END AS recommended_type,
        TRY_CAST(CASE WHEN video_playback_time NOT IN ('-', 'NaN') THEN video_playback_time END AS DOUBLE)
            AS video_playback_time,
        TRY_CAST(timestamp_of_behavior AS BIGINT) AS timestamp_of_behavior,
        TRY_CAST(CASE WHEN comment <> '-' THEN comment END AS INTEGER) AS comment,
        TRY_CAST(CASE WHEN "like" <> '-' THEN "like" END AS INTEGER) AS "like",
        TRY_CAST(CASE WHEN forward <> '-' THEN forward END AS INTEGER) AS forward
    FROM valid
),
items AS (
    SELECT creator,
           count(DISTINCT vid) AS video_count,
           count(DISTINCT uid) AS viewer_count,
           count(*) AS play_count
    FROM typed
    WHERE creator IS NOT NULL
    GROUP BY creator
)
SELECT creator, video_count, viewer_count, play_count,
       CASE WHEN video_count >= avg(video_count) OVER ()
             AND viewer_count >= avg(viewer_count) OVER ()
             AND play_count >= avg(play_count) OVER () THEN 1 ELSE 0 END AS is_hot
FROM items
