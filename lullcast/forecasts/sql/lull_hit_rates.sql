-- uses: forecast_outcomes
select
    zone, lead_day,
    count(*) filter (is_low and was_low) as hits,
    count(*) filter (not is_low and was_low) as misses,
    count(*) filter (is_low and not was_low) as false_alarms,
    count(*) filter (not is_low and not was_low) as correct_negatives,
    hits / nullif(hits + misses, 0) as hit_rate,
    false_alarms / nullif(hits + false_alarms, 0) as false_alarm_ratio,
    hits / nullif(hits + misses + false_alarms, 0) as threat_score
from forecast_outcomes
group by zone, lead_day
