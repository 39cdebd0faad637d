-- February's payouts under the coded scheme.
-- uses: courier_ledgers
SELECT * EXCLUDE (ledger) FROM courier_ledgers WHERE ledger = 'coded'
