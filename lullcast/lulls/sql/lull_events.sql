-- uses: low_spells
select * from low_spells where duration_hours >= 24
