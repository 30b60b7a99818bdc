FROM {{daily_vaccine_cases}}
