SELECT sale_id, purchase_date, dealer_origin, total FROM vehicle_sales
