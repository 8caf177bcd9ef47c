SELECT * FROM kept_occupations
