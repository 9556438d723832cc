"""Customer and loyalty questions over purchases, the menu and memberships."""
