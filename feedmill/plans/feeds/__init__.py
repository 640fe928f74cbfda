"""Jobs that archive and inspect incoming feeds before downstream jobs consume them."""
