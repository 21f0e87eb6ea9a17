-- uses: lull_events, forecast_lull_windows
select
    e.zone, e.start_time, e.end_time,
    count(distinct w.ingest_ts) as warning_pulls, min(w.ingest_ts) as first_warning_ts,
    (epoch_us(e.start_time) - epoch_us(first_warning_ts)) / 36e8 as warning_hours,
    max(epoch_us(least(e.end_time, w.end_time)) - epoch_us(greatest(e.start_time, w.start_time)))
        filter (w.zone is not null) / 36e8 as best_overlap_hours
from lull_events as e
left join forecast_lull_windows as w
    on w.zone = e.zone and w.ingest_ts < e.start_time
    and w.start_time < e.end_time and e.start_time < w.end_time
group by e.zone, e.start_time, e.end_time
