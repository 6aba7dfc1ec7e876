-- The maker list as stored, without null or empty names.
SELECT name AS maker FROM makers WHERE coalesce(name, '') <> ''
