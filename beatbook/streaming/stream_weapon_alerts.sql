SELECT change_id, dr_no, division, station_id, distance_km
FROM changes JOIN division_stations USING (lat, lon, area)
WHERE op = 'insert' AND weapon
