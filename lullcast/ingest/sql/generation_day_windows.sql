-- uses: report_rows
select
    zone, pulled_at, area_code, report_day, calendar_start, elapsed_start, window_end,
    count(*) filter (instant >= elapsed_start and instant < window_end) as elapsed_rows,
    count(*) filter (instant >= calendar_start and instant < window_end) as calendar_rows,
    count(*) filter (instant is null) as bad_time_rows
from report_rows
left join bidding_zones using (zone)
group by all
