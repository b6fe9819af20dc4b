-- Headline output rows: series 'abs' of sector 'p0', any method.
SELECT series, date, sector, value, method FROM gdp WHERE series = 'abs' AND sector = 'p0'
