-- uses: source_keys
with last_pulls as (
    select source_name, zone, max(ingest_ts) as last_ingest_ts from source_keys group by all
    union all
    select 'raw_weather', null, max(ingest_ts) from raw_weather
    union all
    select 'raw_generation', null, max(ingest_ts) from raw_generation
)
select *,
    (epoch_us(timestamptz '2026-10-29 02:00:00+00') - epoch_us(last_ingest_ts)) / 1e6
        as age_seconds,
    case
        when age_seconds is null or age_seconds > 50 * 3600 then 'error'
        when age_seconds > 26 * 3600 then 'warn'
        else 'pass'
    end as status
from last_pulls
