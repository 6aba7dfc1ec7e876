"""Facts about the catalogue site whose pages and records these jobs process.

Every operator takes these as parameters; the jobs over the catalogue tables pass these.
"""

# Origin that relative image and search paths are resolved against.
SITE_ORIGIN = "https://shop.example"

# Path of the product search that result lists come from.
SEARCH_PATH = "/tryangle/productsearch/filtering_search?"

# Largest product count a search bucket may hold before it must be split.
BUCKET_CAP = 500

# Products a result page lists.
PAGE_SIZE = 20
