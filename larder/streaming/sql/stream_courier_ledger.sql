-- A finished stream leaves what one load of everything does.
-- uses: courier_ledger_backfill
SELECT * FROM courier_ledger_backfill
