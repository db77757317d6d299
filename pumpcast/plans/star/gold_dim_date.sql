SELECT DISTINCT date AS date_day, year(date) AS year, month(date) AS month, day(date) AS day,
       strftime(date, '%Y-%m') AS year_month
FROM bronze_weather_daily
