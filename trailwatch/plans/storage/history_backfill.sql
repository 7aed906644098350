-- The history log after a backfill into an empty log.
SELECT * EXCLUDE (load_kind) FROM uploaded_records WHERE load_kind = 'backfill'
