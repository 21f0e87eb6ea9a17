-- uses: source_keys
select
    source_name, zone, ingest_ts as gap_start,
    lead(ingest_ts) over (partition by source_name, zone order by ingest_ts) as gap_end,
    (epoch_us(ifnull(gap_end, max(ingest_ts) over (partition by source_name)))
        - epoch_us(ingest_ts))
        / 36e8 as gap_hours,
    if(gap_hours > 50, 'error', 'warn') as status
from (select distinct source_name, zone, ingest_ts from source_keys)
qualify gap_hours > 26
