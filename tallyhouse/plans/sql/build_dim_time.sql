SELECT strftime(d, '%Y%m%d')::INT AS TimeKey, d AS FullDate, year(d)::INT AS Year,
    quarter(d)::INT AS Quarter, month(d)::INT AS Month, day(d)::INT AS Day,
    dayofweek(d)::INT AS DayOfWeek
FROM calendar_days
