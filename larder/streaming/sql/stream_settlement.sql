-- A finished stream leaves what one load of everything does.
-- uses: settlement_report
SELECT * FROM settlement_report
