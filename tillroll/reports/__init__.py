"""Jobs that compute the site reports and store, rebuild, combine or export them."""
