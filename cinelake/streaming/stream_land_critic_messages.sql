-- The landed feed holds every message once, identified by partition and offset.
SELECT partition, "offset", topic, timestamp, value FROM critic_messages
