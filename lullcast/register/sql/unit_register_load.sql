-- uses: assessed_records
select record_id, unit_id, technology, latitude, longitude, capacity_mw, outcome as location_source
from assessed_records
where record_id is not null and outcome in ('exact', 'plz_centroid')
