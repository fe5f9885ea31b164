"""Weather flags for mosquito breeding conditions."""

from panelcast.functions.numeric import flag

# Breeding conditions: the temperature range in degrees Celsius, and the relative humidity in percent.
BREEDING_TEMPERATURES = (20, 30)
HIGH_HUMIDITY = 70


def temperature_flags(temperature: str = "temperature") -> dict[str, str]:
    min_temp, max_temp = BREEDING_TEMPERATURES
    return {
        "temp_optimal": flag(f"{temperature} BETWEEN {min_temp} AND {max_temp}"),
        "temp_too_cold": flag(f"{temperature} < {min_temp}"),
        "temp_too_hot": flag(f"{temperature} > {max_temp}"),
    }


def weather_flags(
    temperature: str = "temperature", humidity: str = "humidity"
) -> dict[str, str]:
    return {
        **temperature_flags(temperature),
        "humidity_high": flag(f"{humidity} > {HIGH_HUMIDITY}"),
    }
