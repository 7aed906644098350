-- The live messages if the feed comes as one delivery, so that none is a follow-up.
SELECT *, 0::BIGINT AS earlier_hits FROM alert_outbox
