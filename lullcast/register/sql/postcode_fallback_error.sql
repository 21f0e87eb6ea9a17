-- uses: assessed_records
with compared as (
    select technology, capacity_mw,
        2 * 6371 * asin(sqrt(
            sin(radians(centroid_lat - latitude) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(centroid_lat))
                * sin(radians(centroid_lon - longitude) / 2) ^ 2
        )) as error_km,
        floor(latitude * 2 + 0.5) <> floor(centroid_lat * 2 + 0.5)
            or floor(longitude * 2 + 0.5) <> floor(centroid_lon * 2 + 0.5) as misplaced
    from assessed_records
    where record_id is not null and outcome = 'exact' and centroid_lat + centroid_lon is not null
)
select
    technology, count(*) as units, sum(capacity_mw) as capacity_mw,
    avg(error_km) as mean_error_km, max(error_km) as max_error_km,
    count(*) filter (misplaced) as misplaced_units,
    sum(if(misplaced, capacity_mw, 0)) as misplaced_mw
from compared
group by technology
