-- A store that holds one load of every feed covers what the feeds do.
SELECT * FROM source_validation
