-- uses: report_rows
select zone, pulled_at,
    case
        when zone not in (select zone from bidding_zones) then 'unknown_zone'
        when instant is null then 'bad_time'
        when instant < elapsed_start or instant >= window_end then 'outside_window'
        when header = '' then 'empty_header'
    end as reason,
    count(*) as row_count, min(instant) as first_valid_time, max(instant) as last_valid_time
from report_rows
where reason is not null
group by all
