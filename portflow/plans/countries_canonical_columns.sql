-- Country metadata with normalised, canonical column names.
SELECT Continent_Name AS continent_name, Continent_Code AS continent_code, Country_Name AS country_name,
       Two_Letter_Country_Code AS two_letter_country_code, Three_Letter_Country_Code AS three_letter_country_code,
       Country_Number AS country_number
FROM countries
