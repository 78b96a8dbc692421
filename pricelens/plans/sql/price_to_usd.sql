SELECT listing_id, currency, price_usd::DOUBLE AS price_usd FROM ${dollar_prices}
