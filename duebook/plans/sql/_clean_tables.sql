-- The Silver tables, and the views of the raw feeds that many statements need.
clean_accounts AS (
    SELECT *,
        round_even((original_balance::DOUBLE - current_balance::DOUBLE)
            / original_balance::DOUBLE * 10000, 0) / 10000 AS recovery_pct
    FROM accounts
    WHERE original_balance > 0
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY src_order) = 1
),
open_accounts AS (
    SELECT * FROM clean_accounts WHERE status IN ('active', 'ptp_pending', 'legal')
),
clean_ids AS (
    SELECT account_id FROM clean_accounts WHERE account_id IS NOT NULL
),
clean_activities AS (
    SELECT * FROM collection_activities WHERE account_id IN (FROM clean_ids)
),
clean_ptps AS (
    SELECT * FROM ptps WHERE promised_amount > 0 AND account_id IN (FROM clean_ids)
),
clean_payments AS (
    SELECT * FROM payments WHERE amount > 0 AND account_id IN (FROM clean_ids)
),
clean_settlements AS (
    SELECT * FROM settlements WHERE settled_amount > 0 AND account_id IN (FROM clean_ids)
),
clean_cash AS (
    SELECT account_id, payment_date AS cash_date, amount, false AS is_settlement, landed_date
    FROM clean_payments
    UNION ALL
    SELECT account_id, settlement_date, settled_amount, true, landed_date FROM clean_settlements
),
first_debtors AS (
    SELECT * FROM debtors
    WHERE debtor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY debtor_id ORDER BY src_order) = 1
),
raw_facts AS (
    SELECT 'collection_activities' AS source_table, activity_id AS record_id, account_id,
        activity_date AS event_date, landed_date, NULL AS amount
    FROM collection_activities
    UNION ALL
    SELECT 'ptps', ptp_id, account_id, created_date, landed_date, promised_amount FROM ptps
    UNION ALL
    SELECT 'payments', payment_id, account_id, payment_date, landed_date, amount FROM payments
    UNION ALL
    SELECT 'settlements', settlement_id, account_id, settlement_date, landed_date, settled_amount
    FROM settlements
),
valid_updates AS (
    SELECT * FROM account_updates WHERE account_id IS NOT NULL AND original_balance > 0
),
latest_updates AS (
    SELECT * FROM valid_updates
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY extract_date DESC, src_order DESC) = 1
)
