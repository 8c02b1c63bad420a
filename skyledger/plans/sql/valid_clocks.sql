-- Every valid HHMM clock, with its minutes after midnight.
SELECT printf('%02d%02d', minutes // 60, minutes % 60) AS hhmm, minutes
FROM range(1441) AS day(minutes)
