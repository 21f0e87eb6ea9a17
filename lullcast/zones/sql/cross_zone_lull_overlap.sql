-- uses: zone_links, capacity_factors
with hours as (
    select zone, hour_start, is_low, mean_wind_mw + mean_solar_mw as mw, both_mw
    from capacity_factors
    join zone_capacity using (zone)
)
select
    zone_a, zone_b, count(*) as shared_hours,
    count(*) filter (a.is_low) as low_a_hours,
    count(*) filter (b.is_low) as low_b_hours,
    count(*) filter (a.is_low and b.is_low) as both_low_hours,
    count(*) filter (round((a.mw + b.mw) / (a.both_mw + b.both_mw), 9) < 0.1) as pooled_low_hours,
    both_low_hours / nullif(low_a_hours + low_b_hours - both_low_hours, 0) as overlap_share
from zone_links
join hours as a on a.zone = zone_a
join hours as b on b.zone = zone_b and b.hour_start = a.hour_start
group by zone_a, zone_b
