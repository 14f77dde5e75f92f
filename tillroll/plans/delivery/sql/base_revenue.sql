SELECT total_revenue FROM ${delivery_profit}
