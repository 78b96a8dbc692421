SELECT listing_id, brand, model, processor, ram, storage, price FROM ${marked_listings}
