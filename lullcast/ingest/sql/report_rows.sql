select *,
    concat_ws(' - ', nullif(production_type, ''), nullif(direction, '')) as header,
    case when regexp_full_match(local_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d\d:\d\d')
        then try_strptime(local_time, '%Y-%m-%dT%H:%M:%S%z')
    end as instant,
    timezone('Europe/Brussels', pulled_at)::date - 1 as report_day,
    timezone('Europe/Brussels', report_day::timestamp) as calendar_start,
    timezone('Europe/Brussels', (report_day + 1)::timestamp) as window_end,
    window_end - interval 24 hours as elapsed_start
from generation_reports
