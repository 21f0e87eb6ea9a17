select unnest([
    'Biomass', 'Fossil Brown coal/Lignite', 'Fossil Coal-derived gas', 'Fossil Gas',
    'Fossil Hard coal', 'Fossil Oil', 'Geothermal', 'Hydro Pumped Storage',
    'Hydro Run-of-river and poundage', 'Hydro Water Reservoir', 'Other', 'Other renewable',
    'Solar', 'Waste', 'Wind Offshore', 'Wind Onshore'
]) || ' - Actual Aggregated' as header
union all
select 'Hydro Pumped Storage - Actual Consumption'
