-- February's payouts under the documented scheme.
-- uses: courier_ledgers
SELECT * EXCLUDE (ledger) FROM courier_ledgers WHERE ledger = 'documented'
