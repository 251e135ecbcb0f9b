SELECT message_id, malformed, entity, code, year, reported_deaths, stamp FROM ($decoded_messages)
