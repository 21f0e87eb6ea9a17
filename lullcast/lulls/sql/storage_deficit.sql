-- uses: capacity_factors
with zones as (
    select zone, both_mw / 10 as firm_mw, count(*) as hour_count,
        list_reduce(
            list({'now': both_mw / 10 - mean_wind_mw - mean_solar_mw, 'peak': 0e0}
                order by hour_start),
            lambda so_far, step: {
                'now': greatest(so_far.now + step.now, 0),
                'peak': greatest(so_far.peak, so_far.now + step.now)
            },
            {'now': 0e0, 'peak': 0e0}
        ) as deficit,
        sum(greatest(both_mw / 10 - mean_wind_mw - mean_solar_mw, 0)) as shortfall_mwh
    from capacity_factors
    join zone_capacity using (zone)
    group by zone, both_mw
)
select zone, firm_mw, hour_count, deficit.peak as storage_mwh, deficit.now as final_deficit_mwh,
    shortfall_mwh
from zones
