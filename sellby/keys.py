"""Grouping and join keys for each table grain."""

# A listing is a product sold in one org (selling region). Prices and demand are tracked per listing.
LISTING_KEY = ["sku", "org"]
LISTING_DAY_KEY = ["sku", "org", "order_day"]

# A stock item is a product in one warehouse. It can be broken down by storage location or by expiry time (batch).
STOCK_ITEM_KEY = ["sku", "warehouse_id"]
LOCATION_KEY = ["sku", "warehouse_id", "location_no"]
BATCH_KEY = ["sku", "warehouse_id", "expire_epoch"]
