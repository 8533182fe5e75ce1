"""Reports over persisted or lazily built fact rows. They keep null groups and include every order status."""
