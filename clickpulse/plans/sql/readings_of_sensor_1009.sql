-- id and temperature of the readings of sensor '1009'.
SELECT id, temperature FROM readings WHERE id = '1009'
