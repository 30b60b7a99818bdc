FROM {{daily_vaccine_cases}} ORDER BY date DESC LIMIT 10
