"""Data marts (third layer): amounts the platform owes to restaurants and couriers."""
