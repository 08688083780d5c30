SELECT sale_id, revenue, profit FROM priced
