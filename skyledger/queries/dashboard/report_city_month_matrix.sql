SELECT city_name,
       avg(temp) FILTER (month = 1) AS january,
       avg(temp) FILTER (month = 2) AS february,
       avg(temp) FILTER (month = 3) AS march,
       avg(temp) FILTER (month = 4) AS april,
       avg(temp) FILTER (month = 5) AS may,
       avg(temp) FILTER (month = 6) AS june,
       avg(temp) FILTER (month = 7) AS july,
       avg(temp) FILTER (month = 8) AS august,
       avg(temp) FILTER (month = 9) AS september,
       avg(temp) FILTER (month = 10) AS october,
       avg(temp) FILTER (month = 11) AS november,
       avg(temp) FILTER (month = 12) AS december
FROM ${star_facts}
GROUP BY city_name
