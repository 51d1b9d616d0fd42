SELECT transactionid, datetime, transaction_type, sub_type, client, gross_revenue_in_gbp, cost_in_gbp, net_revenue_in_gbp
FROM revenue_mart
