with documents as (
    select distinct pull_id, zone, pulled_at, try_cast(body as json) as document
    from forecast_payloads
)
select pull_id, zone, pulled_at,
    unnest(range(json_array_length(document)::bigint)) as cell_no,
    unnest(json_extract(document, '$[*]')) as location
from documents
