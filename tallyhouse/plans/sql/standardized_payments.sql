-- Every landed payment (without update_id) and every update, with raw and cleaned values.
SELECT
    update_id,
    transaction_id,
    customer_id,
    coalesce(merchant_id, 'Unknown Merchant') AS merchant_id,
    amount,
    CASE
        WHEN currency_key IN ('₹', 'INR ₹', '₹ INR') THEN 'INR'
        WHEN currency_key IN ('$', '$ USD', 'USD $') THEN 'USD'
        WHEN currency_key IN ('€', '€ EUR', 'EUR €') THEN 'EUR'
        WHEN currency_key IN ('£', '£ GBP', 'GBP £') THEN 'GBP'
        WHEN currency_key IN ('¥', '¥ YEN', 'YEN ¥', 'JPY') THEN 'YEN'
        ELSE currency_key
    END AS transaction_currency,
    CASE time_shape
        WHEN '9999-99-99 99:99:99' THEN try_strptime(raw.time, '%Y-%m-%d %H:%M:%S')
        WHEN '99-99-9999 99:99:99' THEN try_strptime(raw.time, '%d-%m-%Y %H:%M:%S')
        WHEN '99-99-9999 99:99' THEN try_strptime(raw.time, '%d-%m-%Y %H:%M')
    END AS transaction_timestamp,
    CASE
        WHEN method_key IN ('credit card', 'cc', 'cc card', 'credit') THEN 'Credit Card'
        WHEN method_key IN ('wallet', 'e wallet', 'onilne wallet', 'app wallet') THEN 'E-Wallet'
        WHEN method_key IN ('debit card', 'db', 'db card', 'debit') THEN 'Debit Card'
        WHEN method_key IN ('upi', 'upi payment') THEN 'UPI'
        WHEN method_key IN ('netbanking', 'net banking') THEN 'Net Banking'
        ELSE 'Other Method'
    END AS payment_method,
    coalesce(transaction_status, 'Unknown Status') AS transaction_status,
    coalesce(city, 'Unknown City') AS customer_city,
    CASE
        WHEN device_key IN ('android', 'android platform') THEN 'Android'
        WHEN device_key IN ('ios', 'iphone', 'i phone', 'apple', 'ios app') THEN 'IOS'
        WHEN device_key IN ('web', 'website', 'web portal', 'browser') THEN 'Website'
        WHEN device_key IN ('ussd', 'unstructured supplementary service data') THEN 'USSD'
        ELSE 'Unknown Device'
    END AS device_type,
    data_source,
    make_timestamp(epoch_us(ingested_at)) AS ingested_at,
    time_shape,
    raw
FROM (
    SELECT
        * EXCLUDE (transaction_status, city),
        array_to_string(list_transform(
            string_split(trim(COLUMNS(['transaction_status', 'city']), ' '), ' '),
            lambda word: upper(word[1]) || lower(word[2:])
        ), ' '),
        upper(trim(currency, ' ')) AS currency_key,
        lower(trim(translate(payment_method, '_-', '  '), ' ')) AS method_key,
        lower(trim(device_type, ' ')) AS device_key,
        regexp_replace(transaction_timestamp, '[0-9]', '9', 'g') AS time_shape,
        {
            'currency': currency, 'time': transaction_timestamp, 'method': payment_method,
            'status': transaction_status, 'city': city, 'device': device_type
        } AS raw
    FROM (FROM raw_transactions UNION ALL BY NAME FROM transaction_updates)
)
