SELECT * EXCLUDE (real_date) REPLACE (price::DOUBLE AS price) FROM ${cleaned_offers}
