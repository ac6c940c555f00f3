-- The brands of the register.
SELECT DISTINCT brand FROM stations WHERE brand IS NOT NULL
