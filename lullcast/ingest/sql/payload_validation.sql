-- uses: payload_locations
with lists as (
    select pull_id, location, name, json_extract(location, '$.hourly.' || name) as items,
        ifnull(json_type(items), 'NULL') as kind,
        if(name = 'time', ['NULL', 'VARCHAR'], ['NULL', 'DOUBLE', 'BIGINT', 'UBIGINT']) as allowed
    from payload_locations, unnest([
        'time', 'wind_speed_10m', 'wind_speed_80m', 'wind_speed_120m', 'wind_speed_180m',
        'shortwave_radiation', 'direct_radiation', 'diffuse_radiation'
    ]) as series (name)
), faults as (
    select pull_id,
        bool_or(
            json_type(location) not in ('OBJECT', 'NULL')
            or json_type(location, '$.hourly') not in ('OBJECT', 'NULL')
            or kind not in ('ARRAY', 'NULL')
            or not list_has_all(allowed, json_type(items, '$[*]'))
        ) as mistyped,
        bool_or(name = 'time' and kind = 'NULL') as no_series,
        bool_or(
            kind = 'ARRAY'
            and json_array_length(items) <> json_array_length(location, '$.hourly.time')
        ) as ragged,
        bool_or(name = 'time' and list_bool_or([
            t is null or strftime(try_strptime(t, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M')
                is distinct from t
            for t in json_extract_string(items, '$[*]')
        ])) as bad_time,
        count(*) filter (name = 'time') as found,
        sum(json_array_length(items)) filter (name = 'time') as entries
    from lists
    group by pull_id
), pulls as (
    select distinct pull_id, zone, json_type(try_cast(body as json)) as kind,
        (select count(*) from grid_cells as g where g.zone = p.zone)::int as cells
    from forecast_payloads as p
)
select pull_id, zone, cells,
    case
        when cells = 0 then 'unknown_zone'
        when kind is distinct from 'ARRAY' or mistyped then 'bad_json'
        when found is null then 'empty'
        when no_series then 'no_series'
        when ragged then 'ragged'
        when bad_time then 'bad_time'
        when found < cells then 'short'
        when found > cells then 'long'
        else 'ok'
    end as verdict,
    if(verdict in ('short', 'long', 'ok'), found, null)::int as locations,
    if(verdict in ('short', 'long', 'ok'), entries, null)::bigint as time_entries
from pulls
left join faults using (pull_id)
