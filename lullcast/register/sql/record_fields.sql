-- Patterns stand in for an XML parser. They suit flat records without attributes or comments.
with records as (
    from register_records
    union all by name
    from register_updates
), fields as (
    select *,
        regexp_extract(xml_text, '^<(\w+)>', 1) as tag,
        [
            if(regexp_matches(xml_text, '<' || child || '/?>'),
                regexp_extract(xml_text, '<' || child || '(?:/>|>([^<]*))', 1), null)
            for child in [
                'EinheitBetriebsstatus', 'Breitengrad', 'Laengengrad', 'Nettonennleistung',
                'Postleitzahl', 'Inbetriebnahmedatum'
            ]
        ] as texts
    from records
    where file_name is null or regexp_full_match(file_name, 'Einheiten(Wind|Solar_\d+)\.xml')
)
select
    record_id, update_id, unit_id, changed_at, file_name,
    case when tag in ('EinheitWind', 'EinheitSolar') and ends_with(xml_text, '</' || tag || '>')
        and (file_name is null or starts_with(file_name, 'Einheiten' || tag[8:]))
        then lower(tag[8:])
    end as technology,
    texts[1] as status_text, texts[2] as lat_text, texts[3] as lon_text,
    texts[4] as capacity_text, texts[5] as plz_text, texts[6] as start_text
from fields
