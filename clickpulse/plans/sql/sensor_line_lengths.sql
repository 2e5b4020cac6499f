-- Code-point length of every raw sensor line.
SELECT seq, CAST(length(line) AS INTEGER) AS len FROM sensor_lines
