-- Legal metric name of every distinct raw name: illegal code points become '_', then a leading digit.
SELECT raw_name,
       regexp_replace(regexp_replace(raw_name, '[^a-zA-Z0-9_:]', '_', 'g'), '^[0-9]', '_') AS name
FROM (SELECT DISTINCT raw_name FROM observations WHERE raw_name IS NOT NULL)
