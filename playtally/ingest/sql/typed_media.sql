-- The video records with their times as instants.
SELECT media_id, id, name, url, channel, duration,
       CASE WHEN regexp_full_match(
           created_at, '\d{4}(-\d\d){2}T([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
       ) THEN make_timestamp(epoch_us(
           try_cast(regexp_replace(created_at, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ)
       )) END AS created_at,
       CASE WHEN regexp_full_match(
           updated_at, '\d{4}(-\d\d){2}T([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
       ) THEN make_timestamp(epoch_us(
           try_cast(regexp_replace(updated_at, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ)
       )) END AS updated_at
FROM media_records
