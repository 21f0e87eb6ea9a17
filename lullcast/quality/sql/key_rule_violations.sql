-- uses: source_keys
select source_name, rule_name, zone, ingest_ts,
    count(*) filter (if(rule_name = 'null_valid_time', valid_time is null, zone <> 'DE'))
        as bad_rows,
    count(*) as pull_rows
from source_keys, (values ('null_valid_time'), ('unaccepted_zone')) as rules (rule_name)
group by all
having bad_rows > 0
