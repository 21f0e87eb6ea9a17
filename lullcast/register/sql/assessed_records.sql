-- uses: record_fields, padded_postcodes
with typed as (
    select *, try_cast(lat_text as double) as own_lat, try_cast(lon_text as double) as own_lon,
        try_cast(capacity_text as double) / 1000 as capacity_mw,
        trim(nullif(plz_text, '')) as code
    from record_fields
)
select typed.*, p.lat as centroid_lat, p.lng as centroid_lon,
    case
        when technology is null then 'unread'
        when status_text is distinct from '35' then 'wrong_status'
        when ifnull(capacity_text, '') = '' then 'missing_capacity'
        when capacity_mw is null or (lat_text <> '' and own_lat is null)
            or (lon_text <> '' and own_lon is null) then 'bad_number'
        when own_lat + own_lon is not null then 'exact'
        when p.lat + p.lng is not null then 'plz_centroid'
        else 'no_location'
    end as outcome,
    if(outcome = 'exact', own_lat, p.lat) as latitude,
    if(outcome = 'exact', own_lon, p.lng) as longitude
from typed
left join padded_postcodes as p on p.plz = repeat('0', 5 - length(code)) || code
