-- The statuses that an order may have.
SELECT unnest([
    'CLOSED', 'COMPLETE', 'PENDING_PAYMENT', 'PROCESSING', 'PENDING',
    'ON_HOLD', 'CANCELED', 'SUSPECTED_FRAUD', 'PAYMENT_REVIEW'
]) AS order_status
