-- The text column ingested_at as a UTC time. The offset is spelled out, so the session's zone plays no part.
make_timestamp(epoch_us(try_cast(
    ingested_at || CASE WHEN regexp_matches(ingested_at, '(Z|[+-]\d\d:\d\d)$') THEN '' ELSE 'Z' END AS TIMESTAMPTZ
)))
