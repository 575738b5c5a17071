-- Lines that arrive in one batch are curated as the backfill curates them.
-- uses: curated_event_backfill
SELECT * FROM curated_event_backfill
