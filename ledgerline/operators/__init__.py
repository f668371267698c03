"""DataFrame → DataFrame operators of the sales and customer loads."""
